"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``queries`` holds one job per operator
over the tables of a data folder. Python code that runs in tasks is shipped
with the task, so executors need no installed copy of the package.
"""

from roadpulse.workers import ship_by_value

ship_by_value(__name__)
