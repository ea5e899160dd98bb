from meteolake.cli import main

raise SystemExit(main())
