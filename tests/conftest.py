import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from comptoir.config import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="comptoir-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("comptoir-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_out(tmp_path):
    return str(tmp_path)
