"""The bank's jobs, one module per business area.

Every job is offered twice: as a function of DataFrames (the library API)
and as a function of ``(spark, root)`` that reads the tables under folder
``root`` and runs the job over all of them.
"""
