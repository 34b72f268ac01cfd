import pytest

from tablewright.streaming.snapshots import SnapshotHistory
from tests.helpers import normalize, rows

SNAPSHOTS = {
    1: [(1, 5), (2, None), (None, 7)],
    2: [(1, 5), (2, 3)],
    3: [],
    4: [(1, 5), (None, 7)],
    5: [(1, 5), (None, 7)],
}
EXPECTED = [(1, 5, 1, 3), (2, None, 1, 2), (None, 7, 1, 2), (2, 3, 2, 3), (1, 5, 4, None), (None, 7, 4, None)]


@pytest.mark.parametrize("replays", [1, 2])
def test_snapshots_open_and_close_versions(spark, root, replays):
    def history():
        return SnapshotHistory(spark, root, "id INT, value INT", time="INT", buckets=2)

    assert history().read().count() == 0
    for at, snapshot in SNAPSHOTS.items():
        for _ in range(replays):
            history().apply(spark.createDataFrame(snapshot, "id INT, value INT"), at)
    assert normalize(rows(history().read())) == normalize(EXPECTED)
    with pytest.raises(ValueError, match="too late"):
        history().apply(spark.createDataFrame([], "id INT, value INT"), 4)
