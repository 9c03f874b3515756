"""DataFrame-to-DataFrame operators of the call-record job."""
