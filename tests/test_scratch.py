"""Tests for cleanup of the shuffle files that intermediate results leave on executor disks."""

from swipesift.sources.scratch import checkpoint


def test_checkpoint_removes_upstream_shuffle_files(spark):
    def list_shuffle_blocks() -> set[str]:
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            name
            for name in disk_manager.getAllBlocks().mkString(" ").split()
            if "shuffle_" in name
        }

    blocks_before = list_shuffle_blocks()
    checkpointed_df = checkpoint(spark.range(100).repartition(3, "id"))
    assert list_shuffle_blocks() <= blocks_before
    assert sorted(row.id for row in checkpointed_df.collect()) == list(range(100))
    assert checkpointed_df.rdd.getNumPartitions() == 3
