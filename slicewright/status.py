"""Status codes reported per request or file, so that one failure doesn't fail the whole job."""

OK = "OK"
INVALID_PARAMETER = "INVALID_PARAMETER"
IO_OPERATION_FAILED = "IO_OPERATION_FAILED"
NOT_FOUND = "NOT_FOUND"
IS_DIRECTORY = "IS_DIRECTORY"
