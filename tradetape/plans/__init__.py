"""Job orchestration for the end-to-end application and its individual steps."""
