import os
import tempfile

import pytest

from tidemark.plans.scan import ROWS_PER_BUCKET_CONF
from tidemark.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, shuffle_partitions=8, app_name="tidemark-tests")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["one_bucket", "many_buckets"])
def buckets(request, spark):
    """Run a test with the whole input in one scan bucket, and again with a
    bucket for every couple of rows so every carry path is exercised."""
    if request.param == "many_buckets":
        spark.conf.set(ROWS_PER_BUCKET_CONF, "2")
    else:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    yield request.param
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
