"""Rearranges documents for training a model to fill in the middle of a text.

A text is cut into prefix, middle and suffix at two places drawn from its id. The parts
are written with marks either prefix first or suffix first, always with the middle last,
so that a model that only reads forward learns to write what fits between two texts.

A text is a row of units, by default code points. The units are counted, and a pattern
made for the row takes exactly as many of them as the draws say, with possessive
quantifiers that never give a unit back. One match then captures the three parts, and
its replacement is the rearranged text. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read_table

# Any code point, a line break too.
CODE_POINT = "."

# Units counted in one piece. A count lists its matches, so single units would need
# many times the memory of a long text.
BLOCK = 1024


@dataclass(frozen=True)
class Marks:
    """What stands before each part. The marks must not occur within each other."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def inside(self, text: Column) -> Column:
        return text.contains(self.prefix) | text.contains(self.suffix) | text.contains(self.middle)


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """How many units follow each other from the start of ``text``."""
    block = f"(?:{unit}){{{BLOCK}}}+"
    rest = F.regexp_replace(text, F.lit(rf"(?s)\A(?:{block})*+"), F.lit(""))
    return (F.regexp_count(text, F.lit(rf"(?s)\G{block}")) * BLOCK
            + F.regexp_count(rest, F.lit(rf"(?s)\G(?:{unit})"))).cast("bigint")


def _literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def draws(key: Column, seed: int) -> list[Column]:
    """Four 32-bit numbers that follow from ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20, unit: str = CODE_POINT,
                   marks: Marks = Marks()) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_units``, ``middle_units`` and ``output`` to
    ``docs``, replacing columns of these names.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of those with the
    suffix first (form ``spm``, else ``psm``). A text that is empty, missing or holds one
    of the marks stays as it is (form ``plain``, no unit counts). Rows with equal keys
    are cut by the same draws, and a missing key counts as an empty one. With a ``unit``
    that does not cover a whole text, what no unit covers goes to the suffix. A text is
    one value of a row, so its length is bounded by what Spark holds there (2 GB).
    """
    first, second, chosen, order = draws(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    cuts = docs.withColumn("n", count_units(whole, unit))
    a, b = (h % (F.col("n") + 1) for h in (first, second))
    plain = (whole == "") | marks.inside(whole) | (chosen % 100 >= percent)
    form = (F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = cuts.withColumns({
        "form": form,
        "prefix_units": F.when(~plain, F.least(a, b)),
        "middle_units": F.when(~plain, F.abs(a - b))})
    take = f"((?:{unit}){{"
    pattern = F.concat(F.lit(rf"(?s)\A{take}"), "prefix_units", F.lit(f"}}+){take}"), "middle_units",
                       F.lit(r"}+)(.*+)\z"))
    p, s, m = map(_literal, (marks.prefix, marks.suffix, marks.middle))
    order_of_parts = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    return cuts.withColumn("output", F.when(F.col("form") == "plain", whole)
                           .otherwise(F.regexp_replace(whole, pattern, order_of_parts)))


def restore(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    p, s, m = (rf"\Q{x}\E" for x in (marks.prefix, marks.suffix, marks.middle))
    return (F.when(form == "psm", F.regexp_replace(
                output, F.lit(rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)\z"), F.lit("$1$3$2")))
            .when(form == "spm", F.regexp_replace(
                output, F.lit(rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)\z"), F.lit("$2$3$1")))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every rearranged document, with the digest of the text
    rebuilt from it."""
    docs = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
