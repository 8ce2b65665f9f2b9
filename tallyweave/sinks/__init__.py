"""Writers for text, delimited, SequenceFile and catalog output."""
