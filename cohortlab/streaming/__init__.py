"""Structured Streaming jobs over the lab and contact feeds.

Each job reads Parquet files of a feed folder as a stream (files are taken in arrival
order, a bounded number or size of files per micro-batch), keeps its state in a checkpoint folder, and
writes its result table. Stopping and restarting with the same checkpoint resumes
after the last committed micro-batch: nothing is lost and nothing counted twice.
"""
