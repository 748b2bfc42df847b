"""Helpers that run jobs so tests can inspect their results and query plans.

Query planning dominates the runtime on small tables, so jobs run concurrently, each in its own
SparkSession. This also checks that jobs do not interfere with each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from statframe.limits import Limit
from statframe.plans.registry import jobs

# Spark records the session config with each SQL execution, including those of streaming queries.
_RUN_LABEL_KEY = "spark.statframe.testRun"


class JobRunner:
    """Run the named jobs against one data directory with the given limits."""

    def __init__(
        self,
        spark: SparkSession,
        job_names: Iterable[str],
        data_dir: str,
        limits: Mapping[Limit, int],
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.limits = limits
        with ThreadPoolExecutor(max_workers=4) as pool:
            self._futures = {name: pool.submit(self._run, name) for name in job_names}
        # Spark evicts old SQL executions, so capture their plans before anything else runs.
        self._plans = self._plans_by_label()

    def result(self, name: str) -> pa.Table:
        """Return the job's result, or re-raise its exception if it failed."""
        return self._futures[name].result()

    def plans(self, name: str) -> str:
        """Return the physical plans of all queries the job executed."""
        return "\n".join(self._plans[self._label(name)])

    def _run(self, name: str) -> pa.Table:
        session = self.spark.newSession()
        for limit, value in self.limits.items():
            session.conf.set(limit.setting, value)
        session.conf.set(_RUN_LABEL_KEY, self._label(name))
        return jobs()[name](session, self.data_dir).toArrow()

    def _label(self, name: str) -> str:
        return f"{name} in run {id(self)}"

    def _plans_by_label(self) -> dict[str, list[str]]:
        self.spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            self.spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        plans = defaultdict(list)
        labels = set(map(self._label, self._futures))
        for execution in map(executions.apply, range(executions.size())):
            configs = execution.modifiedConfigs()
            if (
                configs.contains(_RUN_LABEL_KEY)
                and configs.apply(_RUN_LABEL_KEY) in labels
            ):
                plans[configs.apply(_RUN_LABEL_KEY)].append(
                    execution.physicalPlanDescription()
                )
        return plans


def count_operator_output_rows(df: DataFrame, operator: str) -> int:
    """Execute ``df`` and sum ``numOutputRows`` over the plan nodes named ``operator``."""

    def count_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        is_match = node.nodeName().strip() == operator
        node_rows = node.metrics().apply("numOutputRows").value() if is_match else 0
        return node_rows + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())
