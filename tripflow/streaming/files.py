"""How long file streams look back, and how they look up new files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Spark drops files dated more than a week before the newest one, and forgets
#: the paths it has read as they grow that old, so a late-dated file would be
#: skipped and a re-sent path read twice. Deliveries of any age are expected
#: here; the stream's memory of paths grows with the number of files.
MAX_FILE_AGE = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Run file streams inside this where thousands of files arrive at once.

    Spark looks up each new file in a task of its own, which costs more than
    the look at the file. In here each core gets one task for its share.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)
