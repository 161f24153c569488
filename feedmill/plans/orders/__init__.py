"""The orders job: ingest the four inputs, build the dataset and publish it."""
