"""plenum: article completeness analytics on Spark.

Finds the version of each article that was live on its last visible day of a
week or month, tests it against eight completeness criteria, and reports pass
rates and scores per paid, unpaid and all articles, with histories, gates,
data-quality checks and stream reports.  See ``plenum.catalog`` for the named
reports and ``plenum.plans`` for the composed analysis and the jobs.
"""
