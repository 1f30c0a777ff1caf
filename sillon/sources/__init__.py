"""Sources and sinks: tables, directories of text files, topics and the shared work directory."""
