"""Row counts of plans that have run."""


def counted(df, ending, metric):
    """``metric`` of each node of the executed plan of ``df`` whose name has this ending."""
    def walk(plan):
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return walk(plan.executedPlan())
        if name.endswith("QueryStage"):
            return walk(plan.plan())
        own = [plan.metrics().apply(metric).value()] if name.endswith(ending) else []
        children = plan.children()
        return own + [n for i in range(children.size()) for n in walk(children.apply(i))]

    return walk(df._jdf.queryExecution().executedPlan())
