import os

import pytest


@pytest.fixture(autouse=True)
def joins_as_on_large_tables(with_settings):
    with_settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "Set TOKENIZER_DIR to the folder of the tokenizer model."
    )
