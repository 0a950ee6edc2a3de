"""Column functions: business rules (``rules``) and the topic JSON codec (``json_codec``)."""

from strata.functions import json_codec, rules

__all__ = ["rules", "json_codec"]
