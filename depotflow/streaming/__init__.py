"""Structured Streaming jobs that update tables as sales, files and order entries arrive.

Each job returns a `DataStreamWriter` with its checkpoint location set. Start it with any trigger or
pass it to `running.run_available_now`. No job uses a watermark, so late data is never dropped. All
sinks are idempotent, so a job stopped at any point resumes without data loss or duplicates.
"""
