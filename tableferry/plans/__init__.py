"""Batch jobs that combine sources and operators, modify storage and write reports."""
