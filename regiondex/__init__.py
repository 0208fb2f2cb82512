"""regiondex: regional economic indicators as Spark DataFrame jobs.

The package turns raw payroll-jobs and labour-force feeds, series lookups and
small published files into clean monthly panels, then computes baseline
indexes, month-on-month changes, industry and metro comparisons, pooled
unemployment rates and jobs-to-residents ratios over any number of series.

Layout:

* ``sources``    feed readers, lookups, CSV readers and publishing sinks
* ``functions``  column expressions (parsing, labels, report formatting)
* ``operators``  DataFrame-to-DataFrame building blocks (windows, totals, comparisons)
* ``plans``      the analyses, composed from operators, plus table-folder jobs
* ``streaming``  incremental upserts of the feeds with Structured Streaming
"""

from regiondex.constants import ANCHOR

__all__ = ["ANCHOR"]
