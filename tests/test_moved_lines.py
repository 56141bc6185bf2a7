"""How often jobs shuffle whole sales lines where no lookup is small enough to be broadcast."""

import re

import pytest

from tallyroll.operators.posting import discard_imports, imports_frame
from tallyroll.session import session_setting
from tallyroll.sources.schemas import STAGED_SALES
from tests.test_rules import staged_row


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def shuffles_of_lines(df) -> int:
    return len(re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[[^\]]*\bcity#", plan(df)))


@pytest.fixture
def staged(spark):
    return spark.createDataFrame([staged_row(distributor="shopify", statement="f", order_id="o1", city="Oslo")], STAGED_SALES)


def test_discarding_imports_moves_no_line(spark, staged):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert shuffles_of_lines(discard_imports(staged, imports_frame(spark, [("sddigital", "a.csv")]))) == 0
