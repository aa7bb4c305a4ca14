"""The speed layer: Structured Streaming jobs over the payment topic.

Each job is a ``StreamJob`` that stores its checkpoint and tables in one folder. Its job function
takes ``(spark, data_dir)``, processes all available messages in the stored topic and returns the
result. Rerunning it with the same ``output`` folder resumes from the checkpoint.
"""
