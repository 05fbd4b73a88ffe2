"""Operators that prepare a text corpus for language-model training.

Each module contains one operator or one shared helper; ``queries`` applies the operators to a
folder of tables. Nothing else in the library depends on this subpackage.
"""
