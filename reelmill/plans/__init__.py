"""Batch jobs: harvest, date parsing, export, lake, warehouse, actor CSV, graph load and maintenance."""
