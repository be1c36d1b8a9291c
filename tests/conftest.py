import pytest
from pyspark.sql import SparkSession

from tests.support import ALIASES, LEXICON, make_df
from tidings import schemas
from tidings.operators.scoring import RuleScorer


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession. Uses a non-UTC time zone because results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_blocks(configure):
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def few_state_stores(configure):
    """Use fewer shuffle partitions: streaming tests run many tiny micro-batches, each with overhead per state store."""
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def lexicon(spark):
    return make_df(spark, LEXICON, schemas.LEXICON_SCHEMA)


@pytest.fixture(scope="session")
def scorer(lexicon):
    return RuleScorer(lexicon)


@pytest.fixture(scope="session")
def aliases(spark):
    return make_df(spark, ALIASES, schemas.ALIASES_SCHEMA)
