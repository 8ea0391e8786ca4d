"""Column-level building blocks: text repair, JSON access and time handling.

Each helper returns a native Spark ``Column`` expression, so it runs inside
whole-stage code generation on the executors.
"""
