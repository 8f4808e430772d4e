"""Column expressions shared by the jobs. All of them run inside the JVM.

Expressions used in catalog views or wide select lists are written as SQL strings (`*_sql`).
"""
