"""The command-line launcher runs jobs on the active session."""

import os

from clickstream.__main__ import main
from clickstream.plans import loading
from clickstream.sources.sinks import latest_complete_run


def test_split_and_load_lines_from_the_command_line(spark, sf001, scratch):
    main(["split", sf001, os.path.join(scratch, "split")])
    reports = {r.report for r in latest_complete_run(spark, os.path.join(scratch, "split")).collect()}
    assert reports == {"highest_value_page_per_user", "total_timespent_per_term", "queries_per_action"}
    out = os.path.join(scratch, "lines")
    main(["load-lines", sf001, out])
    assert loading.read_loaded(spark, out).count() + loading.read_quarantined(spark, out).count() == \
        spark.read.parquet(f"{sf001}/page_view_lines.parquet").count()
