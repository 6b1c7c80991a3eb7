"""Operators for preparing language-model training data.

Each module holds one operator over documents or conversations: tokenizing,
chat formatting, token counting, toxicity scoring, exact and near
deduplication, secret and license scans, quality rules, source mixing, token
files, vector clusters and repetitions within texts.
``queries`` applies them to a folder of tables with production settings.
"""
