"""Mix sources of documents to target weights, measured in words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrays import WHITE, WORD
from ledgerline.session import checkpointed

# Documents of a source that are sorted in one task.
RUN_DOCUMENTS = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take from each source, given (source, source_size): adds ``target``.

    Sources in code point order, null last, get ``weights`` in turn and share the size of all
    sources by weight. No target exceeds ``most`` times its source; what is cut goes to the others
    by weight. In the order of ``most * size / weight`` the full sources come first, so one running
    sum finds the level at which the rest share what is left.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    sized = sizes.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[place])
    sized = sized.withColumn("bound", F.col("source_size") * F.lit(float(most)))
    ranked = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), "source")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    share = left / F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
    # A source is full if even the share at its own turn exceeds its bound. After the first that is not, shares only fall: the largest is the level.
    sized = sized.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") >= F.col("bound"))
    level = F.max(F.when(~F.col("full"), F.col("share"))).over(Window.partitionBy())
    return sized.select("source", "source_size", F.when(F.col("full"), F.col("bound")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", run_documents: int = RUN_DOCUMENTS,
) -> DataFrame:
    """How much of each document a mix takes: (``id_col``, size, source_size, target, taken), in words.

    Within its source a document's place follows a random key, a hash of its id and ``seed``. The
    mix takes a source from the start until its target is used up, in whole passes where the target
    exceeds the source; the document at the cut is taken in part. So ``taken`` sums to the target
    rounded to a word, and reruns agree. Each source is sorted in runs of ``run_documents``
    documents at most on average, and the sums of the runs place each run.

    Null texts have size 0 and are never taken. Null is a source of its own. Documents that share
    an id follow each other. Other columns are ignored.
    """
    sized = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    runs = totals.select("source", F.ceil(F.col("rows") / run_documents).alias("runs"))
    targets = source_targets(totals.select("source", "source_size"), weights, most).withColumnRenamed("source", "of")
    runs = runs.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source")

    key = F.xxhash64("id", F.lit(seed))
    part = F.floor((F.shiftrightunsigned(key, 11) / F.lit(float(2**53))) * F.col("runs"))
    placed = sized.join(runs, F.col("source").eqNullSafe(F.col("of"))).select("id", "of", "size", "source_size", "target", key.alias("key"), part.alias("run"))
    # The order within a run is that of the unsigned key, as the runs are cut.
    inside = Window.partitionBy("of", "run").orderBy(F.shiftrightunsigned("key", 1), "key", "id", "size")
    placed = placed.withColumn("after", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    run_sums = sized.join(runs, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", part.alias("run")).agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("of").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = run_sums.select(F.col("of").alias("of_"), F.col("run").alias("run_"), F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("start"))
    placed = placed.join(starts, F.col("of").eqNullSafe(F.col("of_")) & (F.col("run") == F.col("run_")))

    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - passes * F.col("source_size") - (F.col("start") + F.col("after") - F.col("size"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document comes once for each pass that takes it whole, and its first words once more where
    the source's budget ends inside it. Rows without an id are left out, since a mix takes
    documents by id; so are documents without words.
    """
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, **options).where("taken > 0")
    mix = mix.select(F.col(id_col).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("_taken") / F.col("_size"))))
    joined = docs.join(mix.dropDuplicates(["_id"]).hint("shuffle_hash"), F.col(id_col) == F.col("_id")).withColumn("_pass", times)
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_pass") - 1) * F.col("_size")).cast("int")
    # Cutting before each word but the first keeps the white space between them.
    pieces = F.split(text_col, f"(?<={WHITE})(?={WORD[:-1]})")
    lead = F.when(F.col(text_col).rlike(f"^{WHITE}"), 1).otherwise(0)
    text = F.when(words == F.col("_size"), F.col(text_col)).otherwise(F.array_join(F.slice(pieces, 1, words + lead), ""))
    return joined.withColumn(text_col, text).select(docs.columns)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take documents from every source in proportion to weights 5, 2 and 1, at most three times each."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
