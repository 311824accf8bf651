"""Exact duplicates found by progressive refinement.

Texts that differ in length or in their first characters can't be equal. So the first
pass over the documents groups them by length and by a hash of the beginning, and only
the documents of groups with several rows have their whole text hashed in the second.
Groups are counted in every task before the shuffle, so one text repeated in a third of
all rows is no burden to any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.llm.text import one_spaced
from opsgraph.session import checked_broadcast, materialize


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     prefix_chars: int = 200) -> DataFrame:
    """`docs` without the text, plus keep_id, group_size and kept.

    Texts are equal if they are identical once every run of white space is one space;
    NULL equals the empty text. Of equal texts the row with the least `key` is kept, NULL
    keys last; of repeated rows with the same key exactly one. keep_id is the kept row's
    key. An empty table gives no rows. Columns named _chars, _start, _hash or _row are
    used internally and must not occur in `docs`.
    """
    clean = one_spaced(F.col(text))
    sized = docs.withColumns({"_chars": F.length(clean), "_start": F.xxhash64(F.left(clean, F.lit(prefix_chars)))})
    alike = materialize(sized.groupBy("_chars", "_start").agg(F.count("*").alias("n")).where("n > 1")
                        .select("_chars", "_start", F.lit(True).alias("_alike")), "exact-alike")
    hashed = materialize(
        sized.join(checked_broadcast(alike, alike.count()), ["_chars", "_start"], "left")
        .withColumn("_hash", F.when(F.col("_alike"), F.unhex(F.sha2(clean, 256))))
        .withColumn("_row", F.monotonically_increasing_id())
        .drop(text, "_start", "_alike"), "exact-hashed")
    first = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("id"), F.col("_row").alias("row")))
    groups = materialize(hashed.where("_hash IS NOT NULL").groupBy("_hash").agg(
        first.alias("_first"), F.count("*").alias("_size")).where("_size > 1"), "exact-groups")
    single = F.col("_first").isNull()
    return (hashed.join(checked_broadcast(groups, groups.count()), "_hash", "left")
            .withColumns({"keep_id": F.when(single, F.col(key)).otherwise(F.col("_first.id")),
                          "group_size": F.coalesce("_size", F.lit(1)).cast("long"),
                          "kept": single | (F.col("_first.row") == F.col("_row"))})
            .drop("_chars", "_hash", "_row", "_first", "_size"))
