from ranktide.operators.joins import join_lookup
from tests.comparison import assert_rows


def test_join_lookup_preserves_columns_that_collide_with_its_temp_column(spark):
    df = spark.range(2).selectExpr("id", "'mine' AS _KEY_HASH")
    lookup_df = spark.range(1).selectExpr("id", "'theirs' AS _key_hash_")
    assert_rows(
        join_lookup(df, lookup_df, ["id"], "left"),
        [(0, "mine", "theirs"), (1, "mine", None)],
    )
