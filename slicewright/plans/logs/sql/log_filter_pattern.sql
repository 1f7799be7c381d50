WITH {{entries}}
SELECT entry_id, node_id, epoch_ms, level, message, contains(searched[1], 'timeout') AS in_message,
       contains(searched[2], 'timeout') AS in_logger, contains(searched[3], 'timeout') AS in_exception
FROM entries WHERE in_message OR in_logger OR in_exception
