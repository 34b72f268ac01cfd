from tablewright.functions.joins import left_columns_join

from .helpers import rows


def test_inner_join_keeps_left_columns_and_multiplies_on_repeated_right_keys(spark):
    left = spark.createDataFrame([(1, 3), (2, 4), (3, 5), (None, 6)], "id INT, value INT")
    right = spark.createDataFrame([(1, 20), (1, 21), (2, 300), (None, 0)], "id INT, value INT")
    assert rows(left_columns_join(left, right)) == [(1, 3), (1, 3), (2, 4)]
