"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    greatest,
    input_file_block_start,
    input_file_name,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_cols`` to avoid name collisions."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text"), *extra_cols)


def row_key() -> Column:
    """Build a join key from the id and text hash, since ids may be null or duplicated."""
    return F.array(col("doc_id").cast("long"), xxhash64(text_or_empty())).alias(
        "row_key"
    )


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` marked ``kept`` in ``keep_flags``.

    Rows are deduplicated before the shuffle to avoid hot keys in the join.
    """
    return (
        docs.select(row_key(), struct("*").alias("document"))
        .dropDuplicates(["row_key"])
        .join(keep_flags.filter("kept"), "row_key", "left_semi")
        .select("document.*")
    )


def file_row_order() -> Column:
    """Build a sort key for a table's on-disk row order, since Spark reads large files first.

    The key is only valid for a single scan, so materialize it before reusing it.
    """
    return struct(
        input_file_name().alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return regexp_count(text, lit(WORD)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, so array functions do not recompute it per element."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute an array's cumulative sums in O(n log n) by doubling the stride at each step."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), last_step), array, add_shifted)

    return bind_once(values, scan)
