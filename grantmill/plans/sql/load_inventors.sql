SELECT * FROM batch_inventors
