"""Jobs: functions of (spark, root folder) that read the shop's tables and run the operators.

``reports`` holds read-only jobs. ``runs`` holds jobs that change tables; they return
their result and, when given an output folder, write the changed tables there (never
over their inputs).
"""
