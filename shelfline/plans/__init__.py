"""End-to-end jobs and named reports over a catalogue data folder."""
