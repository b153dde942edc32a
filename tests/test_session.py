import pytest

from atalaya.session import (
    get_broadcast_threshold,
    defaults_of,
    get_shuffle_partitions,
    get_streaming_defaults,
)
from tests.support import settings


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("512b", 512), ("64MB", 2**26)]
)
def test_broadcast_threshold_is_parsed_to_bytes(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


def test_streaming_shuffle_partitions_use_default_parallelism_unless_configured(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "77")
    with defaults_of(session, get_streaming_defaults(session)):
        assert get_shuffle_partitions(session) == 77
    session.conf.unset("spark.sql.shuffle.partitions")
    with defaults_of(session, get_streaming_defaults(session)):
        assert get_shuffle_partitions(session) == spark.sparkContext.defaultParallelism
    assert get_shuffle_partitions(session) == 200
