"""Measure the rows and bytes that a job shuffles."""

from pyspark.sql import DataFrameWriter


def _shuffled_rows(node, column):
    if node.nodeName() == "ShuffleQueryStage" and column in node.schema().fieldNames():
        yield int(str(node.getRuntimeStatistics().rowCount().get()))
    if node.nodeName().endswith("QueryStage"):
        yield from _shuffled_rows(node.plan(), column)
    for index in range(node.children().size()):
        yield from _shuffled_rows(node.children().apply(index), column)


def _shuffled_bytes(node):
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield sum(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from _shuffled_bytes(node.plan())
    for index in range(node.children().size()):
        yield from _shuffled_bytes(node.children().apply(index))


def shuffled_bytes(df):
    """Execute the DataFrame's plan and return the compressed size of each shuffle in bytes."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(_shuffled_bytes(plan.executedPlan()))


class WriteRecorder:
    """Patch DataFrameWriter to record every DataFrame that is subsequently written."""

    def __init__(self, monkeypatch):
        self._frames = []
        original_init = DataFrameWriter.__init__

        def record_write(writer, df):
            self._frames.append(df)
            original_init(writer, df)

        monkeypatch.setattr(DataFrameWriter, "__init__", record_write)

    def rows_with(self, column, *result_dfs):
        """Count the rows in shuffles containing `column` across the recorded DataFrames and `result_dfs`."""
        total = 0
        for df in (*self._frames, *result_dfs):
            plan = df._jdf.queryExecution().executedPlan()
            if (
                plan.nodeName() == "AdaptiveSparkPlan"
                and f"{column}#" in plan.toString()
            ):
                plan.execute().count()
                total += sum(_shuffled_rows(plan.executedPlan(), column))
        return total
