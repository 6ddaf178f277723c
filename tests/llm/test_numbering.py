from pyspark.sql import functions as F

from claimwright.llm.numbering import salt_skewed_ids
from tests.llm.corpora import collect_row_counts


def test_salts_only_skewed_ids(spark):
    df = spark.range(36_000).select(
        "id", F.when(F.col("id") % 3 > 0, -F.col("id")).alias("doc_id")
    )
    salted_df = salt_skewed_ids(df, "doc_id")
    assert len(collect_row_counts(salted_df, "doc_id")) == 36_000
    assert collect_row_counts(salted_df.filter("id % 3 > 0")) == collect_row_counts(
        df.dropna()
    )
