"""Jobs: each takes ``(spark, data_dir)``, reads the raw tables there and returns a DataFrame.

Jobs write their stage tables under a folder of the output root named for the
input data folder, so runs over different inputs never mix. A stage written
once in a session is read back by later jobs instead of being recomputed.
"""
