import time

from ledgerline.session import checkpointed


def _shuffled_blocks(spark):
    """Disk blocks of shuffles that this process still holds."""
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {str(blocks.apply(i)) for i in range(blocks.size()) if str(blocks.apply(i)).startswith("shuffle_")}


def test_checkpoint_leaves_no_shuffled_rows(spark):
    before = _shuffled_blocks(spark)
    counts = checkpointed(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    for _ in range(50):
        left = _shuffled_blocks(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert counts.count() == 7 and sum(r["count"] for r in counts.collect()) == 1000
