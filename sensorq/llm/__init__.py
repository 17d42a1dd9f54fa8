"""Operators that prepare text and embeddings for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
sensorq.llm.jobs applies them to a folder of tables. Nothing outside this
subpackage depends on it.
"""
