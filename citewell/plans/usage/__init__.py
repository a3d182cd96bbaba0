"""Chat bot usage: the button press event log and the metrics derived from it."""
