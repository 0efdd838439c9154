"""Operations for preparing language-model training data at scale.

Each module holds one operator as a DataFrame -> DataFrame function plus the
ready-made job that applies it to a data folder's tables.
"""
