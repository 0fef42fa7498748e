import pytest

from tillsight.llm.byte_bpe import Tokenizer


@pytest.fixture(scope="session")
def spark(spark):
    """Create a separate session with Arrow batches small enough that most groups span multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)
