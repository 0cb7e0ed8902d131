"""Helpers for collecting Spark stage metrics in tests."""


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics for the stages it triggered."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        spark.sparkContext._jsc.parallelize([0], 1).count()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    start_marker_id = run_marker_stage()
    action()
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(start_marker_id + 1, run_marker_stage())
    ]


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its total shuffle write size in bytes."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )
