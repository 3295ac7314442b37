"""Structured Streaming jobs that incrementally update tables as trips arrive.

Meter records can arrive days or weeks late and must still be counted, so no job drops rows behind
a watermark. Small state is kept in Spark's state store. State that grows with trip volume is kept
in the job's own table, from which each micro-batch reads only the affected period partitions.
"""
