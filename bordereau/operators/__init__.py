"""DataFrame operators shared by the reports. Each keeps its work distributed when keys are skewed."""
