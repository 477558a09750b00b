"""Generic DataFrame -> DataFrame operators for admission-day panels."""
