"""Runnable jobs over a folder of tables, and the table store they write to.

Every job has the shape ``job(spark, folder, **params) -> DataFrame``: it
reads the raw tables of ``folder``, runs the operators, writes where the job
is a writing one, and returns a lazy DataFrame for the caller to act on.
"""
