import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def executed_plans(spark):
    """Provide a function that returns the text of all physical plans executed during the test."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = list_executions().last().executionId()

    def get_plans() -> str:
        newest_first = list_executions().reverseIterator()
        plans = []
        while (
            newest_first.hasNext()
            and (execution := newest_first.next()).executionId() > baseline_id
        ):
            plans.append(execution.physicalPlanDescription())
        return "\n".join(plans)

    return get_plans
