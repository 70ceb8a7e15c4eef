"""Data sources and sinks: landing directories, file formats, input tables and persisted tables."""
