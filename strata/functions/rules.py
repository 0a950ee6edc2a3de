"""Business rules as native Column expressions.

Every function returns a ``pyspark.sql.Column`` built from built-in functions,
so the rules run inside whole-stage code generation with no Python UDF.  The
literal labels are the specification and must be matched exactly: case and
spaces matter, and a NULL input takes the ``else`` branch unless noted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _map(col: ColumnOrName, pairs: list[tuple[list[str], object]], default: object) -> Column:
    col = _c(col)
    expr = None
    for values, label in pairs:
        cond = col.isin(values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ts_literal(value) -> Column:
    """A zoneless timestamp constant (``TIMESTAMP_NTZ``) from text or a Column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def processing_time(as_of=None) -> Column:
    """The job's clock: a pinned ``as_of`` when given, else the local time."""
    return F.localtimestamp() if as_of is None else ts_literal(as_of)


# --- text -----------------------------------------------------------------

def clean_name(col: ColumnOrName) -> Column:
    """Strip ASCII spaces at both ends; tabs and U+3000 stay."""
    return F.trim(_c(col))


def amount_yuan(col: ColumnOrName) -> Column:
    """'¥' followed by the amount with its two decimals, e.g. ¥5999.00; NULL stays NULL."""
    return F.concat(F.lit("¥"), _c(col).cast("string"))


def email_domain(col: ColumnOrName) -> Column:
    """Text after the first '@'; the whole address when there is none; NULL stays NULL."""
    col = _c(col)
    return F.substring(col, F.instr(col, "@") + 1, F.length(col) + 1)


# Defaults for a user who is missing or has a NULL field, in the wide table.
USER_DEFAULTS = {
    "username": "Unknown User",
    "email": "unknown@example.com",
    "phone": "00000000000",
    "city": "Unknown City",
}


def with_user_default(col: ColumnOrName, field: str) -> Column:
    return F.coalesce(_c(col), F.lit(USER_DEFAULTS[field]))


# --- category and status maps ------------------------------------------------

def category_normalized(col: ColumnOrName) -> Column:
    """Detail-layer category: 电子产品 ELECTRONICS, 服装鞋帽 CLOTHING, 家居用品 HOME, 办公用品 OFFICE, else OTHER."""
    return _map(col, [
        (["电子产品"], "ELECTRONICS"),
        (["服装鞋帽"], "CLOTHING"),
        (["家居用品"], "HOME"),
        (["办公用品"], "OFFICE"),
    ], "OTHER")


def category_code(col: ColumnOrName) -> Column:
    """Coded category: 电子产品 ELEC, 服装鞋帽 CLOTH, 家居用品 HOME, anything else (办公用品 too) OTHER."""
    return _map(col, [
        (["电子产品"], "ELEC"),
        (["服装鞋帽"], "CLOTH"),
        (["家居用品"], "HOME"),
    ], "OTHER")


def status_desc(col: ColumnOrName) -> Column:
    """Status text: PENDING 待处理, COMPLETED 已完成, SHIPPED 已发货, CANCELLED 已取消, else 未知状态."""
    return _map(col, [
        (["PENDING"], "待处理"),
        (["COMPLETED"], "已完成"),
        (["SHIPPED"], "已发货"),
        (["CANCELLED"], "已取消"),
    ], "未知状态")


def status_code(col: ColumnOrName) -> Column:
    """Status code: PENDING 1, COMPLETED 2, SHIPPED 3, CANCELLED 4, else 0."""
    return _map(col, [
        (["PENDING"], 1),
        (["COMPLETED"], 2),
        (["SHIPPED"], 3),
        (["CANCELLED"], 4),
    ], 0).cast("int")


# --- city and phone maps -----------------------------------------------------

def city_tier(col: ColumnOrName) -> Column:
    """Wide-table tier of the raw city: 一线城市, 新一线城市 (重庆 included), 其他城市, 未知 for NULL."""
    col = _c(col)
    return (F.when(col.isin("北京", "上海", "广州", "深圳"), F.lit("一线城市"))
            .when(col.isin("杭州", "南京", "武汉", "成都", "重庆"), F.lit("新一线城市"))
            .when(col.isNotNull(), F.lit("其他城市"))
            .otherwise(F.lit("未知")))


def city_level(col: ColumnOrName) -> Column:
    """Summary-layer level of the raw city: 一线, 新一线 (without 重庆), else 其他 (NULL too)."""
    return _map(col, [
        (["北京", "上海", "广州", "深圳"], "一线"),
        (["杭州", "南京", "武汉", "成都"], "新一线"),
    ], "其他")


def province(col: ColumnOrName) -> Column:
    """Province of the raw city: 北京市, 上海市, 广东省 (广州, 深圳), 浙江省 (杭州), else 其他省份."""
    return _map(col, [
        (["北京"], "北京市"),
        (["上海"], "上海市"),
        (["广州", "深圳"], "广东省"),
        (["杭州"], "浙江省"),
    ], "其他省份")


def phone_carrier(col: ColumnOrName) -> Column:
    """Carrier by number prefix: 138, 139 中国移动; 188, 189 中国联通; 133, 153 中国电信; else 其他."""
    col = _c(col)
    prefix = F.substring(col, 1, 3)
    return (F.when(prefix.isin("138", "139"), F.lit("中国移动"))
            .when(prefix.isin("188", "189"), F.lit("中国联通"))
            .when(prefix.isin("133", "153"), F.lit("中国电信"))
            .otherwise(F.lit("其他")))


# --- time ------------------------------------------------------------------

def date_string(col: ColumnOrName) -> Column:
    """'yyyy-MM-dd' text of a zoneless timestamp; dates are compared as text downstream.

    Built from the value's own date, so no session time zone (and no
    daylight-saving gap) can shift it.
    """
    return F.to_date(_c(col)).cast("string")


def order_hour(col: ColumnOrName) -> Column:
    return F.hour(_c(col)).cast("int")


def is_weekend(col: ColumnOrName) -> Column:
    """True on Saturday or Sunday, false otherwise and for NULL."""
    return F.coalesce(F.dayofweek(_c(col)).isin(1, 7), F.lit(False))


def days_since(col: ColumnOrName, as_of) -> Column:
    """Calendar days from the timestamp's date to the date of ``as_of``."""
    return F.datediff(F.to_date(ts_literal(as_of)), F.to_date(_c(col))).cast("int")


def days_ago(as_of, days: int) -> Column:
    """The date ``days`` before ``as_of``, as 'yyyy-MM-dd' text."""
    return F.date_sub(F.to_date(ts_literal(as_of)), days).cast("string")


# Text positions of the fields in a zoneless timestamp's 'yyyy-MM-dd HH:mm:ss[.ffffff]' form.
_TEXT_SPANS = {"yyyy-MM-dd HH:mm:ss": (1, 19), "HH:mm:ss": (12, 8), "yyyy-MM-dd": (1, 10)}


def format_time(col: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text of a zoneless timestamp in a datetime pattern, e.g. 'yyyy-MM-dd HH:mm:ss' or 'HH:mm:ss'.

    The common patterns are cut from the value's own text, so no session time
    zone can shift them; other patterns go through ``date_format``.
    """
    col = _c(col)
    if pattern in _TEXT_SPANS:
        start, length = _TEXT_SPANS[pattern]
        return F.substring(col.cast("timestamp_ntz").cast("string"), start, length)
    return F.date_format(col, pattern)


def clock_time(col: ColumnOrName) -> Column:
    """'HH:mm:ss' text of a timestamp."""
    return format_time(col, "HH:mm:ss")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def seconds_between(start: ColumnOrName, end: ColumnOrName, scale: int = 2) -> Column:
    """``end - start`` in seconds, rounded half away from zero to ``scale`` places."""
    exact = micros_between(start, end).cast("decimal(30,6)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.round(exact, scale).cast(f"decimal(18,{scale})")


# --- grades ----------------------------------------------------------------

def growth_level(rate: ColumnOrName) -> Column:
    """> 0.1 高增长; > 0.05 中增长; > 0 低增长; otherwise, NULL included, 负增长."""
    rate = _c(rate)
    return (F.when(rate > 0.1, F.lit("高增长"))
            .when(rate > 0.05, F.lit("中增长"))
            .when(rate > 0, F.lit("低增长"))
            .otherwise(F.lit("负增长")))


def latency_grade(seconds: ColumnOrName) -> Column:
    """< 5 s 优秀; < 10 s 良好; otherwise 需要优化; NULL when there is no latency."""
    seconds = _c(seconds)
    return (F.when(seconds.isNull(), F.lit(None).cast("string"))
            .when(seconds < 5, F.lit("优秀"))
            .when(seconds < 10, F.lit("良好"))
            .otherwise(F.lit("需要优化")))


# --- validity --------------------------------------------------------------

def valid_order(user_id: ColumnOrName = "user_id", total_amount: ColumnOrName = "total_amount") -> Column:
    """An order the cleaning layer accepts: it names a user and has a positive amount."""
    amount = _c(total_amount)
    return _c(user_id).isNotNull() & amount.isNotNull() & (amount > 0)


def round_mean(total: Column, count: Column, scale: int, precision: int = 10) -> Column:
    """Exact ``total / count`` rounded half away from zero to ``scale`` places."""
    return F.round(total / count.cast("decimal(20,0)"), scale).cast(f"decimal({precision},{scale})")
