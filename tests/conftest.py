import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir") and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def models(spark):
    """A segmentation and a small spend forest fitted on the planted customers."""
    from basketlens.operators import segmentation
    from basketlens.operators.forest import fit_spend_model
    from tests.test_models import planted_rfm

    rfm, _ = planted_rfm(spark)
    seg = segmentation.fit_segment_model(rfm)
    training = rfm.selectExpr("customerid", "frequency", "recency", "monetary",
                              "monetary * 0.4 AS target_monetary")
    return seg, fit_spend_model(training, num_trees=20)
