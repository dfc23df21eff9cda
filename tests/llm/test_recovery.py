"""Tests that query results are unchanged when lost shuffle output is recomputed."""

from concurrent.futures import ThreadPoolExecutor

from candlemill.frames import get_checkpoint_dir
from candlemill.llm import queries
from tests.llm.corpora import bag

QUERIES_ENDING_IN_SHUFFLE = (
    queries.repeated_passages,
    queries.near_duplicates,
    queries.license_scan,
    queries.warc_round_trip,
    queries.sequence_packing,
    queries.nearest_neighbours,
    queries.language_model_scores,
)


def test_results_unchanged_after_losing_all_shuffle_output(
    spark, sample_tables, as_if_large
):
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(4) as pool:
        result_dfs = list(
            pool.map(
                lambda query: query(spark, sample_tables), QUERIES_ENDING_IN_SHUFFLE
            )
        )
        expected = list(pool.map(bag, result_dfs))
        tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
        tracker.removeOutputsOnExecutor("driver")
        assert all(expected) and list(pool.map(bag, result_dfs)) == expected
