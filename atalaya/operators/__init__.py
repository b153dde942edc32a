"""Table operators: functions that take DataFrames and column names and return DataFrames.

Operators are domain-agnostic. Each assumes that one hot key may account for a third of all rows,
and its docstring explains how it keeps that skew from overloading a single task.
"""
