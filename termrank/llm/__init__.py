"""Operations that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames and a
thin job function of ``(spark, folder)`` that applies it to a stored table.
Nothing else in the library imports this subpackage.
"""
