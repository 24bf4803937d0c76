"""Incremental, restartable Structured Streaming versions of the warehouse loads.

Exchange files can arrive weeks late and must never be dropped, so no watermark could close a window and a
state store would grow without bound. These jobs therefore keep their state in warehouse tables and merge
each micro-batch into them.
"""
