"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds
the whole-table jobs ``run_<name>(spark, tables_dir)`` built on them.
"""
