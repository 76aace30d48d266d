"""Convert texts to templates in pure Spark SQL, with typed slots for numbers, names and units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    shiftrightunsigned,
    size,
    transform,
    upper,
    when,
    xxhash64,
)

# Slot codes. All other tokens are encoded as non-negative hashes.
NUMBER, NAME, UNIT = -1, -2, -3

# Matches words and numbers (including separators). Skips punctuation and symbols such as $ or %.
TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and proportion. Matched only after a number.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres gallon gallons cup cups
    s second seconds min minute minutes h hour hours day days week weeks month months year years
    mph kph
    cent cents dollar dollars euro euros yen peso pesos rupee rupees usd eur gbp
    percent degree degrees
""".split()


def tokenize(df: DataFrame) -> DataFrame:
    """Replace ``text`` with original-case tokens (``words``) and lowercase tokens (``values``)."""
    # Normalize sharp s: it uppercases to SS, which lowercasing does not reverse.
    text = replace("text", lit("ß"), lit("ss"))
    tokenized_df = df.withColumn(
        "words", regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
    )
    return tokenized_df.withColumn(
        "values", transform("words", lambda w: lower(w))
    ).drop("text")


def template_codes(names: bool = True) -> Column:
    """Encode each token. Any mixed-case word counts as a name, even at the start of a sentence."""

    def is_number(value: Column) -> Column:
        return (value < ":") | value.isin(NUMBER_WORDS)

    def encode_token(value: Column, index: Column) -> Column:
        word = get("words", index)
        slot = when(is_number(value), NUMBER)
        slot = slot.when(value.isin(UNITS) & is_number(get("values", index - 1)), UNIT)
        if names:
            slot = slot.when((word != value) & (word != upper(word)), NAME)
        return slot.otherwise(_literal_code(value))

    return transform("values", encode_token)


def literal_codes() -> Column:
    """Like `template_codes`, but hash every token without substituting slots."""
    return transform("values", _literal_code)


def build_token_windows(
    encoded_df: DataFrame, widths: Sequence[int], by_value: Column | None = None
) -> DataFrame:
    """Return one row per window (``width``, ``start``) with its ``codes``, ``values`` and ``key``.

    The key is a hash of the codes. A window with more slots than literal words may be a title-case
    duplicate, so it gets a second row, flagged ``by_value``, keyed on a hash of the values. Where
    the ``by_value`` argument is true, only that row is emitted. Keys built entirely from slots,
    such as a sequence of numbers, are flagged ``generic``.
    """
    # An outer explode stops Spark from inferring a filter that would tokenize each text again.
    exploded_df = encoded_df.withColumn("width", explode(lit(list(widths)))).select(
        "*", posexplode_outer("codes").alias("start", "code")
    )
    start, width = col("start"), col("width")
    codes, values = (F.slice(name, start + 1, width) for name in ("codes", "values"))
    windows_df = exploded_df.where(start + width <= size("codes")).withColumn(
        "codes", codes
    )
    slot_count = sum(
        when(get("codes", i) < 0, 1).otherwise(0) for i in range(max(widths))
    )
    key_modes = when(2 * col("slots") > width, lit([False, True])).otherwise(
        lit([False])
    )
    if by_value is not None:
        key_modes = when(by_value, lit([True])).otherwise(key_modes)
    variants_df = windows_df.withColumn("slots", slot_count).withColumn(
        "by_value", explode_outer(key_modes)
    )
    key = when(col("by_value"), xxhash64(values)).otherwise(xxhash64("codes"))
    is_generic = ~col("by_value") & (col("slots") == width)
    keyed_df = variants_df.withColumns(
        {"key": key, "generic": is_generic, "values": values}
    )
    return keyed_df.drop("code", "words", "slots")


def _literal_code(value: Column) -> Column:
    return shiftrightunsigned(xxhash64(value), 1)
