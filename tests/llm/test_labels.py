from collections import Counter

from cotejo.llm.labels import get_majority_labels, sample_per_class
from tests.checks import assert_same_rows
from tests.llm.samples import table


def test_majority_vote_excludes_invalid_labels_and_ties(spark):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (None, 1),
    ]
    labels = table(spark, "doc_id bigint, toxic int", votes)
    assert_same_rows(get_majority_labels(labels, "toxic"), [(1, 1), (2, 0)])


def test_sampling_is_bounded_preserves_rare_class_and_is_independent_of_partitioning(
    spark,
):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 99, id) AS key", "int(key < 30) AS label"
    )
    first_sample, second_sample = (
        sample_per_class(df.repartition(n), ["label"], "key", 600, 0).collect()
        for n in (1, 5)
    )
    counts = Counter((row.label, row.weight) for row in first_sample)
    assert counts[1, 1.0] == 20 and 300 < counts[0, 29_980 / 600] < 600
    assert first_sample == second_sample
