"""Detect benchmark items in documents, including copies with different numbers, names or units.

Token windows from the document and item templates are hash-joined. Matches of one item at the same
offset in a document form an *alignment*, which is accepted if its slot substitutions are
consistent. The implementation uses only Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.llm.steps import (
    document_id,
    materialize_and_release_shuffle,
    text_or_empty,
)
from quoteloom.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    literal_codes,
    template_codes,
    tokenize,
    build_token_windows,
)
from quoteloom.operators.skew import salted_join

WINDOW_TOKENS = 8
MIN_ITEM_TOKENS = 4
MIN_LEAK_TOKENS = 13
MIN_LEAK_FRACTION = 0.8
SIEVE_CELLS = 1 << 20

_ITEM_COLUMNS = ["item_id", "item_version", "item_tokens"]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per document and ``benchmark (item_id, text)`` item that it contains.

    The columns are ``doc_id``, ``item_id``, ``item_tokens``, ``covered`` (matched tokens) and
    ``changed`` (substituted slots). A leak must cover `MIN_LEAK_TOKENS` tokens, or
    `MIN_LEAK_FRACTION` of a short item. Matching ignores case, punctuation and whitespace.

    Slots may be substituted at any density, provided the alignment as a whole preserves half a
    window of the item's words. Slot-only sequences, such as a row of numbers, must match exactly.

    Items shorter than a window must match in full, and those below `MIN_ITEM_TOKENS` are too short
    to identify and never match. Null or empty texts and documents with a null id never match
    either. Duplicate rows count once, texts that share an item id are matched separately, and a
    null item id is reported as null. Other columns are ignored.
    """
    item_windows_df = materialize_and_release_shuffle(
        _build_item_windows(benchmark), "item-windows"
    )
    widths = sorted(
        width for (width,) in item_windows_df.select("width").distinct().collect()
    )
    texts_df = documents.select(document_id(), text_or_empty()).where(
        col("doc_id").isNotNull()
    )
    encoded_df = tokenize(texts_df).select(
        "doc_id", "values", template_codes().alias("codes")
    )
    prefiltered_df = _prefilter_windows(
        build_token_windows(encoded_df, widths or [WINDOW_TOKENS]), item_windows_df
    )
    candidates_df = materialize_and_release_shuffle(
        prefiltered_df.select("key", "generic", "doc_id", "start", "values"),
        "window-hits",
    )

    code, doc_value = (col(name)[col("step")] for name in ("codes", "values"))
    is_unchanged_word = (
        ~col("by_value") & (code != NUMBER) & (doc_value == col("given"))
    )
    tokens_df = (
        _join_matching_windows(candidates_df, item_windows_df)
        .select("*", posexplode("item_values").alias("step", "given"))
        .select(
            "doc_id",
            *_ITEM_COLUMNS,
            "offset",
            struct(
                (col("item_start") + col("step")).alias("place"),
                code.alias("code"),
                "given",
                doc_value.alias("found"),
                is_unchanged_word.alias("kept"),
                (col("values") == col("item_values")).alias("verbatim"),
            ).alias("token"),
        )
    )
    # Each item token appears at most a few times per alignment, so the collected set is bounded.
    alignments_df = tokens_df.groupBy("doc_id", *_ITEM_COLUMNS, "offset").agg(
        collect_set("token").alias("tokens")
    )
    verbatim_tokens = F.filter("tokens", lambda token: token["verbatim"])
    is_valid_alignment = _has_literal_overlap(
        col("tokens")
    ) & _has_consistent_substitutions(col("tokens"))
    matched_tokens = when(is_valid_alignment, col("tokens")).otherwise(verbatim_tokens)
    changed_position = when(col("given") != col("found"), col("place"))
    coverage_df = (
        alignments_df.select("doc_id", *_ITEM_COLUMNS, inline(matched_tokens))
        .groupBy("doc_id", *_ITEM_COLUMNS)
        .agg(
            size(collect_set("place")).alias("covered"),
            size(collect_set(changed_position)).alias("changed"),
        )
    )
    min_coverage = least(lit(MIN_LEAK_TOKENS), MIN_LEAK_FRACTION * col("item_tokens"))
    return coverage_df.where(col("covered") >= min_coverage).drop("item_version")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents whose ids are reported by `find_leaks`, preserving the input schema."""
    leaks_df = find_leaks(documents, benchmark)
    return documents.join(
        leaks_df, documents["doc_id"] == leaks_df["doc_id"], "left_anti"
    )


def _build_item_windows(benchmark: DataFrame) -> DataFrame:
    """Build each item's token windows in three encodings, so documents need only one.

    The full template matches copies with normal casing. The template without name slots matches
    uppercase or lowercase copies, where names cannot be detected. The literal encoding matches
    title-case copies, where every word looks like a name.
    """
    items_df = benchmark.select("item_id", text_or_empty()).distinct()
    encodings = array(template_codes(), template_codes(names=False), literal_codes())
    encoded_df = tokenize(items_df.withColumn("item_version", xxhash64("text"))).select(
        "item_id",
        "item_version",
        size("values").alias("item_tokens"),
        "values",
        posexplode(encodings).alias("reading", "codes"),
    )
    windows_df = build_token_windows(
        encoded_df, range(MIN_ITEM_TOKENS, WINDOW_TOKENS + 1), col("reading") == 2
    )
    widest_df = windows_df.where(
        col("width") == least("item_tokens", lit(WINDOW_TOKENS))
    )
    renamed_df = widest_df.withColumnsRenamed(
        {"start": "item_start", "values": "item_values"}
    )
    return renamed_df.drop("reading").distinct()


def _prefilter_windows(
    doc_windows_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Drop nearly all non-matching document windows before the shuffle.

    Uses a blocked Bloom filter of the item keys with at most `SIEVE_CELLS` rows, so it can be
    broadcast regardless of the benchmark size.
    """
    bucket = col("key").bitwiseAND(SIEVE_CELLS - 1).alias("cell")
    bitmask = expr(
        "shiftleft(1L, int(key >> 58 & 63)) | shiftleft(1L, int(key >> 52 & 63))"
    )
    bloom_filter_df = item_windows_df.groupBy(bucket).agg(
        bit_or(bitmask).alias("marks")
    )
    # Use a left join: an inner join would make Spark recompute every key for a null check.
    joined_df = doc_windows_df.select("*", bucket).join(
        broadcast(bloom_filter_df), "cell", "left"
    )
    return joined_df.where(zeroifnull("marks").bitwiseAND(bitmask).eqNullSafe(bitmask))


def _join_matching_windows(
    candidates_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Join document and item windows on ``key`` and add each match's ``offset``.

    Joining on generic keys would pair every row of numbers with every other. Generic windows
    therefore never anchor an alignment and are joined only at positions implied by an existing one.
    """
    is_generic = col("generic")
    anchors_df = salted_join(
        candidates_df.where(~is_generic).drop("generic"),
        item_windows_df.where(~is_generic),
        "key",
    )
    anchors_df = anchors_df.withColumn("offset", col("start") - col("item_start"))
    alignments_df = anchors_df.select("doc_id", *_ITEM_COLUMNS, "offset").distinct()
    # The item id may be null, so use the hash of the item's text as the join key.
    generic_windows_df = (
        item_windows_df.where(is_generic).drop("item_id", "item_tokens").distinct()
    )
    expected_df = salted_join(alignments_df, generic_windows_df, "item_version")
    expected_df = expected_df.withColumn("start", col("offset") + col("item_start"))
    extensions_df = expected_df.join(
        candidates_df.where(is_generic).drop("generic"), ["doc_id", "start", "key"]
    )
    return anchors_df.unionByName(extensions_df)


def _has_literal_overlap(tokens: Column) -> Column:
    """Check that at least half a window of words, including names and units, is unchanged."""
    unchanged_positions = array_distinct(
        F.filter(tokens, lambda token: token["kept"])["place"]
    )
    return 2 * size(unchanged_positions) >= least("item_tokens", lit(WINDOW_TOKENS))


def _has_consistent_substitutions(tokens: Column) -> Column:
    """Check that each name and unit has a single replacement and distinct names stay distinct.

    Numbers must also be replaced consistently, but one conflict is allowed because two quantities
    may be equal by coincidence.
    """

    def count_conflicts(code: int, field: str) -> Column:
        slots = F.filter(tokens, lambda token: token["code"] == code)
        pairs = array_distinct(
            transform(slots, lambda s: array(s["given"], s["found"]))
        )
        return size(pairs) - size(array_distinct(slots[field]))

    name_unit_conflicts = (
        count_conflicts(NAME, "given")
        + count_conflicts(NAME, "found")
        + count_conflicts(UNIT, "given")
    )
    return (name_unit_conflicts == 0) & (count_conflicts(NUMBER, "given") <= 1)
