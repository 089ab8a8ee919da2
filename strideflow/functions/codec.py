"""Byte, base64, JSON and number-text codecs as Spark column expressions.

Everything here stays inside the JVM (no Python UDFs), so the expressions
take part in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# Standard base64 alphabet with '=' padding only at the end.  Together with
# the length check (a multiple of four characters) this admits exactly the
# padded standard form.  A plain character class keeps the regex linear on
# members of many thousand characters.
_BASE64_CHARS = r"\A[A-Za-z0-9+/]*={0,2}\z"


def utf8_text(col: Column) -> Column:
    """Bytes as UTF-8 text; null for null input or invalid UTF-8."""
    return F.try_validate_utf8(col.cast("string"))


def decode_base64_text(col: Column) -> Column:
    """Strict standard base64 (padded to a multiple of four) to UTF-8 text.

    Null when the input is null, uses another alphabet, lacks padding,
    has stray characters or decodes to bytes that are not UTF-8.
    """
    strict = col.rlike(_BASE64_CHARS) & (F.length(col) % 4 == 0)
    raw = F.when(strict, F.try_to_binary(col, F.lit("base64")))
    return utf8_text(raw)


def base64_text(col: Column) -> Column:
    """UTF-8 bytes of a string as padded base64 without line breaks."""
    return F.regexp_replace(F.base64(F.encode(col, "UTF-8")), r"[\r\n]", "")


_END_MARK = "_end"
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def with_json_object(df: DataFrame, text: str, schema: StructType, out: str) -> DataFrame:
    """Add ``out``: the text parsed as exactly one JSON object, else null.

    A plain parse would ignore whatever follows the object. So the text is read
    as an array's first element, before an end mark that carries the text's hash;
    only a parse that got there, with nothing else in between, counts.
    ``inline(array(struct))`` keeps one parse per row however often ``out`` is used.
    """
    marked = ArrayType(StructType([*schema.fields, StructField(_END_MARK, LongType())]))
    mark = F.xxhash64(text)
    whole = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_END_MARK}":'), mark.cast("string"), F.lit("}]"))
    listed = df.select("*", F.inline(F.array(F.struct(F.from_json(whole, marked, _STRICT_JSON).alias("_objects")))))
    first, second = (F.get("_objects", F.lit(k)) for k in (0, 1))
    reached = (F.size("_objects") == 2) & (second[_END_MARK] == mark)
    return listed.withColumn(out, F.when(reached & first.isNotNull(), first.dropFields(_END_MARK))).drop("_objects")


def with_float_text(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out``: the 32-bit float ``source`` as the shortest decimal that reads back.

    Plain notation with at least one digit after the point: 7.0, -1.5, 28.5,
    31375.3, 10000000.0, 0.00001.  The value is scaled to [1, 10) and rounded
    half-even to 1, 2, ... 9 significant digits; the first rounding whose
    decimal reads back as the same float is written, so the text is the
    shortest such decimal (ties go to the even digit).  Most scores stop at
    the second try.  Null stays null; zeros, NaN and infinities are written
    as Spark casts them (0.0, -0.0, NaN, Infinity).

    The steps are separate projections over plain columns, so generated
    code stays small and each value is computed once per row.
    """
    col = F.col(source)
    d = col.cast("double")
    mag = F.floor(F.log10(F.abs(d))).cast("int")
    finite = ~F.isnan(d) & (F.abs(d) < float("inf")) & (d != 0)
    step = df.select(
        "*",
        finite.alias("_ft_finite"),
        F.when(finite, mag).alias("_ft_mag"),
        F.when(finite, F.abs(d) / F.pow(F.lit(10.0), mag.cast("double"))).alias("_ft_scaled"),
        F.when(d < 0, F.lit("-")).otherwise(F.lit("")).alias("_ft_sign"),
    )
    scaled, m, sign = F.col("_ft_scaled"), F.col("_ft_mag"), F.col("_ft_sign")

    def digits(k):
        return F.round(F.bround(scaled, k) * F.lit(10.0 ** k), 0).cast("long").cast("string")

    def reads_back(k):
        text = F.concat(sign, digits(k), F.lit("E"), (m - F.lit(k)).cast("string"))
        return text.try_cast("float") == col

    pick = F.when(reads_back(0), F.lit(0))
    for k in range(1, 9):
        pick = pick.when(reads_back(k), F.lit(k))
    step = step.withColumn("_ft_k", pick)
    chosen = F.when(F.col("_ft_k") == 0, digits(0))
    for k in range(1, 9):
        chosen = chosen.when(F.col("_ft_k") == k, digits(k))
    step = step.withColumn("_ft_digits", chosen)
    point = F.length(F.col("_ft_digits")) + m - F.col("_ft_k")
    text = F.concat(sign, _plain(F.regexp_replace(F.col("_ft_digits"), "0+$", ""), point))
    result = F.when(F.col("_ft_finite") & F.col("_ft_k").isNotNull(), text).otherwise(col.cast("string"))
    return step.withColumn(out, result).drop("_ft_finite", "_ft_mag", "_ft_scaled", "_ft_sign",
                                             "_ft_k", "_ft_digits")


def _plain(digits: Column, point: Column) -> Column:
    """Plain decimal text of 0.<digits> x 10^point, with at least one fraction digit."""
    n = F.length(digits)
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    mixed = F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                     F.substring(digits, point + 1, n))
    return F.when(point <= 0, below_one).when(point >= n, whole).otherwise(mixed)
