"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface and, below it, the job
that applies the operator to a folder of tables. Nothing outside this
subpackage imports it.
"""
